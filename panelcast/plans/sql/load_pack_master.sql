WITH records AS (
    SELECT file_kind, [nullif(trim(field, ' '), '') FOR field IN string_split(line_text, '|')] AS f
    FROM master_lines
    WHERE coalesce(f[1], '') NOT IN ('Pack_Id', 'Corp_ID')
),
packs AS (
    SELECT DISTINCT
        if(length(f[1]) < 7, lpad(f[1], 7, '0'), f[1]) AS packid,
        f[2] AS product,
        f[3] AS pck_desc,
        f[4] AS corp_id,
        if(regexp_full_match(f[5], '[0-9]+(\.[0-9]+)?'), try_cast(f[5] AS DOUBLE), NULL) AS pack_size
    FROM records
    WHERE file_kind = 'pack' AND len(f) = 6
),
corps AS (SELECT DISTINCT f[1] AS corp_id, f[2] AS corp_desc FROM records WHERE file_kind = 'corp' AND len(f) = 2)
SELECT packid, pck_desc, corp_desc, pack_size
FROM packs p
LEFT JOIN corps c ON p.corp_id IS NOT DISTINCT FROM c.corp_id
