"""Lazily evaluated stages: a job requests the result it needs, and only that stage and its dependencies are built."""

from __future__ import annotations

import contextvars
import inspect
import threading
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.inputs import Inputs
from panelcast.sources.workspace import Scratch, materialize


class stage:
    """Decorator for a lazy, thread-safe plan attribute that is built once, on first access.

    The method's parameter names declare the upstream stages it depends on.
    """

    shared = False

    def __init__(self, func: Callable[..., Any]) -> None:
        self.define = func
        self.name = func.__name__
        self.reads = tuple(inspect.signature(func).parameters)[1:]
        self.__doc__ = func.__doc__

    def __get__(self, plan: Plan | None, owner: type) -> Any:
        if plan is None:
            return self
        new_future: Future = Future()
        future = plan.results.setdefault(self.name, new_future)
        if future is new_future:
            try:
                future.set_result(
                    plan.advance(self) if plan.goals else plan.build(self)
                )
            except BaseException as error:
                future.set_exception(error)
        return future.result()


class shared_stage(stage):
    """A stage that is materialized to a scratch table because it is read more than once."""

    shared = True


class Plan:
    """A DAG of stages over a set of input tables.

    ``shared`` overrides, by stage name, whether a stage is materialized, for jobs that read it more or less often than usual.

    Without ``goals``, every stage is cached for later use. With ``goals``, only those stages may be requested, and each
    scratch table is deleted as soon as its last consumer is materialized. Use such a plan as a context manager, which
    deletes the remaining tables on exit. If the result must outlive the plan, call ``finish`` or ``only`` instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        settings: Settings = DEFAULT_SETTINGS,
        shared: Mapping[str, bool] | None = None,
        goals: Collection[str] = (),
    ) -> None:
        self.spark = spark
        self.tables = tables
        self.settings = settings
        self.shared = shared or {}
        self.goals = goals
        self.results: dict[str, Future] = {}
        self._scratch: dict[str, Scratch] = {}
        self._stored: set[str] = set()
        self._lock = threading.Lock()

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        input_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        **options: Any,
    ) -> Self:
        """Create a plan over the tables in ``input_dir``."""
        return cls(spark, Inputs(spark, input_dir), settings, **options)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._forget(set(self._scratch))

    def stores(self, wanted: stage) -> bool:
        """Return whether a stage is materialized to a table, which truncates its lineage."""
        return self.shared.get(wanted.name, wanted.shared)

    def build(self, wanted: stage) -> Any:
        """Build a stage's result. Subclasses may override this to persist results elsewhere."""
        result = self.unstored(wanted.name)
        return materialize(result) if self.stores(wanted) else result

    def advance(self, wanted: stage) -> Any:
        """Build a stage required by the goals, then delete the scratch tables that have no remaining consumers."""
        with self._lock:
            if wanted.name not in self._needed():
                raise ValueError(
                    f"{wanted.name} is not, or no longer, on the way to {', '.join(self.goals)}"
                )
            scratch = self._scratch[wanted.name] = Scratch()
        with scratch.collecting():
            result = self.build(wanted)
        if self.stores(wanted):
            scratch.keep_only(result)
            with self._lock:
                self._stored.add(wanted.name)
                self._forget(self._scratch.keys() - self._needed())
        return result

    def unstored(self, name: str) -> DataFrame:
        """Build a stage without materializing it, for callers that read it once or persist it elsewhere."""
        target_stage = getattr(type(self), name)
        return target_stage.define(self, *self.gather(*target_stage.reads))

    def gather(self, *names: str) -> list[Any]:
        """Return the named stages, building them concurrently so that small stages do not leave the cluster idle."""
        if sum(name not in self.results for name in names) < 2:
            results_by_name = {
                name: getattr(self, name)
                for name in sorted(names, key=self.results.__contains__)
            }
            return [results_by_name[name] for name in names]
        with ThreadPoolExecutor(len(names)) as pool:
            futures = [
                pool.submit(
                    contextvars.copy_context().run,
                    inheritable_thread_target(self.spark)(getattr),
                    self,
                    name,
                )
                for name in names
            ]
            return [future.result() for future in futures]

    def finish(self, *names: str) -> list[Any]:
        """Build and return the named stages as the plan's only goals. No stage may have been built yet.

        Intermediate tables are deleted as early as possible. Ownership of the tables that the results still depend on
        passes to the caller. On error, all scratch tables are deleted.
        """
        if self.results:
            raise ValueError(
                "the plan has already built stages, whose readers it does not know"
            )
        self.goals = names
        with self:
            results = self.gather(*names)
            for scratch in self._scratch.values():
                scratch.leave_to_caller()
            return results

    def only(self, name: str) -> Any:
        """Call ``finish`` for a single stage and return its result."""
        return self.finish(name)[0]

    def _needed(self) -> set[str]:
        """Return the goals and their transitive dependencies, without traversing past already materialized stages."""
        required, frontier = set(), set(self.goals)
        while frontier:
            required |= frontier
            frontier = {
                dep
                for name in frontier - self._stored
                for dep in getattr(type(self), name).reads
            } - required
        return required

    def _forget(self, names: set[str]) -> None:
        for name in names:
            self.results.pop(name)
            self._stored.discard(name)
            self._scratch.pop(name).keep_only()
