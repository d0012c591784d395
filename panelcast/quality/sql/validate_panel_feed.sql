SELECT row_no, failed_check
FROM (
    SELECT row_no, unnest([
        CASE WHEN (
            regexp_full_match(date, '[0-9]{4}(0[1-9]|1[0-2])')
            AND year = left(date, 4)
            AND quarter = year || 'Q' || ((try_cast(right(date, 2) AS INTEGER) + 2) // 3)
        ) IS NOT true THEN 'period' END,
        CASE WHEN (pchc IN (SELECT pchc FROM site_register)) IS NOT true THEN 'site' END,
        CASE WHEN regexp_full_match(packid, '[0-9]{7}') IS NOT true THEN 'packid' END,
        CASE WHEN market IS NULL OR atc3 IS NULL OR molecule IS NULL THEN 'product' END,
        CASE WHEN (isfinite(units) AND isfinite(sales)) IS NOT true THEN 'amount' END,
        CASE WHEN row_no > min(row_no) OVER (
            PARTITION BY
                year, date, quarter, pchc, hospital, province, city, district, market, atc3, molecule, packid,
                if(isnan(units), NULL, units), if(isnan(sales), NULL, sales)
        ) THEN 'resent' END
    ]) AS failed_check
    FROM panel_feed
)
WHERE failed_check IS NOT NULL
