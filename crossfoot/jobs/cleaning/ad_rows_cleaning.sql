SELECT
    record_id, report, profile_id, campaign_id, keyword_id,
    if(report = 'search_term' AND coalesce(target_id, '') = '', keyword_id, target_id) AS target_id,
    spends
FROM api_ad_rows
WHERE lower(trim(sponsored_type, {{white_space}})) = 'sp'
    AND trim(profile_id, {{white_space}}) <> ''
