WITH ad_records AS (FROM api_ad_rows), {{enriched}}
SELECT record_id, sid, profile_id, matched_by FROM enriched
