-- uses: unadjusted_delivery
SELECT *, sales_before * factor AS sales_after
FROM (
    SELECT
        r.rule_no,
        r.factor,
        count(m.winner) AS rows_matched,
        count(*) FILTER (m.winner = r.rule_no) AS rows_won,
        coalesce(sum(m.sales) FILTER (m.winner = r.rule_no), 0) AS sales_before
    FROM analyst_rules r
    LEFT JOIN (SELECT sales, matches[1].rule_no AS winner, unnest(matches) AS matched FROM unadjusted_delivery) m
      ON m.matched.rule_no = r.rule_no
    WHERE r.kind = 'adjust' AND NOT isnan(r.factor)
    GROUP BY r.rule_no, r.factor
)
