-- The current form of every pack code in the feed.
SELECT DISTINCT
    packid AS sent_code,
    CASE left(packid, 5)
        WHEN '47775' THEN '58906' || substr(packid, 6, 2)
        WHEN '06470' THEN '64895' || substr(packid, 6, 2)
        ELSE packid
    END AS current_code
FROM panel_feed
