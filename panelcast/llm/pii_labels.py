"""Generate PII span labels for an unlabelled corpus using weak supervision.

Sampled passages are labelled with the standard regex patterns. Synthetic values are then injected between words:
PII in formats that the patterns miss, and unlabelled hard negatives such as dates, prices and version numbers.
"""

from __future__ import annotations

import functools
import random
import re
import string
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, make_valid_utf8, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.batches import slice_by_text_bytes
from panelcast.llm.pii_patterns import Span, find_pattern_spans

PASSAGE_CHARS = 240
PASSAGES_PER_DOCUMENT = 2

# Template placeholders: # is a digit, % a number below 256, ^ a hexadecimal digit, ~ a letter or digit, & a word
# and * a capitalised word.
PII_TEMPLATES = {
    "email": "&@&.com|&.&@&.org|&.##@&#.&.com|&_&%@&.co.uk|& [at] & [dot] com|&(at)&(dot)org|&.&[at]&.net|& (at) &.de",
    "ip": "%.%.%.%|%.%.%.%|%[.]%[.]%[.]%|^^^^:^^^:^^^^:^:^^^^:^^^^:^^^:^^^^|^^^^:^^^::^^^^:^^^^",
    "card": "################|#### #### #### ####|####-####-####-####|#### ###### #####|####.####.####.####",
    "phone": "+# (###) ###-####|+## ## #### ####|+###########|(###) ###-####|###-###-####|###.###.####|####/#######",
}
# Opt-in PII kinds with no standard pattern: names after a title, street addresses and account numbers.
EXTRA_PII_TEMPLATES = {
    "name": "Mr. * *|Mrs. * *|Ms. * *|Dr. * *|Herr * *|Frau * *|Mme * *|Sra. * *",
    "address": "% * Street, * #####|% * Road, * #####|*straße %, ##### *|% rue *, ##### *|Calle * %, ##### *",
    "account": "DE## #### #### #### #### ##|ES## #### #### #### #### ####|DE####################|AT##################",
}
HARD_NEGATIVE_TEMPLATES = (
    "####-##-##|##.##.####|#/##/####|##:##|##:##:##|####|####-####|(####)|%|% % %|%, %, %|#,###,###.##|$%.##|#.#####|"
    "+%|v#.%.#|#.#.#|#####|########|###-#-##-######-#|@&|& @ %|&.&|www.&.com|https://&.org/&/%|at &|(&)|[&]|[%]|&_&|"
    "^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^|&=~~~~~~~~~~~~~~~~~~~~|~~~~~~~~~~~~|##### ### ##### #### ##### ##"
)

_LABELLED_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    }
)


def generate_synthetic_value(
    templates: str, words: list[str], rng: random.Random
) -> str:
    """Pick one of the pipe-delimited templates and fill its placeholders with random values."""
    choices = {
        "#": string.digits,
        "%": range(256),
        "^": "0123456789abcdef",
        "~": string.ascii_letters + string.digits,
        "&": words,
        "*": [word.capitalize() for word in words],
    }
    return "".join(
        str(rng.choice(choices.get(char, char)))
        for char in rng.choice(templates.split("|"))
    )


def _inject_synthetic_value(
    passage: str, spans: list[Span], writings: Mapping[str, str], rng: random.Random
) -> tuple[str, list[Span]]:
    """Insert a synthetic value after a word or at the start, and return the new passage with its updated spans."""
    boundaries = [
        0,
        *(
            match.start()
            for match in re.finditer(r"(?<=[^\W\d])(?:[.,;:!?]*\s|\Z)", passage)
        ),
    ]
    insert_at = rng.choice(
        [
            boundary
            for boundary in boundaries
            if not any(span.start < boundary < span.end for span in spans)
        ]
    )
    kind = rng.choice([*writings, None, None, None])
    words = re.findall(r"[^\W\d_]{2,10}", passage.lower()) or ["info"]
    value = generate_synthetic_value(
        writings.get(kind, HARD_NEGATIVE_TEMPLATES), words, rng
    )
    insertion = f" {value}" if insert_at else f"{value} "
    shifts = [len(insertion) * (span.start >= insert_at) for span in spans]
    shifted_spans = [
        Span(span.kind, span.start + shift, span.end + shift)
        for span, shift in zip(spans, shifts)
    ]
    start = insert_at + insertion.index(value)
    return passage[:insert_at] + insertion + passage[insert_at:], shifted_spans + [
        Span(kind, start, start + len(value))
    ] * bool(kind)


def _sample_labelled_passages(
    text: str, seed: int, writings: Mapping[str, str]
) -> Iterator[dict]:
    """Sample labelled passages without splitting spans. The first is centred on a digit or '@' if the text has one."""
    rng = random.Random(f"{seed} {text}")
    spans = find_pattern_spans(text)
    candidate_positions = [match.start() for match in re.finditer("[0-9]+|@", text)]
    for passage_index in range(PASSAGES_PER_DOCUMENT):
        midpoint = rng.choice(
            candidate_positions
            if candidate_positions and passage_index == 0
            else range(len(text))
        )
        start, end = (
            max(midpoint - PASSAGE_CHARS // 2, 0),
            midpoint + PASSAGE_CHARS // 2,
        )
        overlapping = [span for span in spans if span.start < end and span.end > start]
        start, end = min([start, *(span.start for span in overlapping)]), max(
            [end, *(span.end for span in overlapping)]
        )
        passage = text[start:end]
        labels = [
            Span(span.kind, span.start - start, span.end - start)
            for span in overlapping
        ]
        for _ in range(rng.randint(1, 4)):
            passage, labels = _inject_synthetic_value(passage, labels, writings, rng)
        yield {"text": passage, "spans": labels}


def _label_batches(
    batches: Iterable[pa.RecordBatch], seed: int, writings: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        passages = [
            passage
            for text in batch["text"].to_pylist()
            for passage in _sample_labelled_passages(text, seed, writings)
        ]
        yield pa.RecordBatch.from_pylist(passages, _LABELLED_SCHEMA)


def generate_weak_labels(
    docs: DataFrame,
    sample_size: int = 4000,
    seed: int = 0,
    writings: Mapping[str, str] = PII_TEMPLATES,
) -> DataFrame:
    """Return labelled passages (``text`` and ``spans``) from a hash sample of about ``sample_size`` documents.

    ``writings`` maps each PII kind to the templates to inject. A model learns the kinds in ``TrainingSettings.kinds``.

    The output is deterministic for the same rows and ``seed``, regardless of partitioning. Null and empty texts are
    skipped, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    is_sampled = (
        pmod(xxhash64(lit(seed), "doc_id", "text"), lit(max(docs.count(), 1)))
        < sample_size
    )
    texts = (
        docs.filter(is_sampled)
        .select(make_valid_utf8("text").alias("text"))
        .filter("text != ''")
    )
    return texts.mapInArrow(
        functools.partial(_label_batches, seed=seed, writings=writings),
        from_arrow_schema(_LABELLED_SCHEMA),
    )
