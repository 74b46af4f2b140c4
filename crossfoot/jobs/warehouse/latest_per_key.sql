FROM wh_traffic
QUALIFY row_number() OVER (
    PARTITION BY sid, asin
    ORDER BY {{latest_traffic_first}},
        sessions_total DESC NULLS LAST, sessions_browser DESC NULLS LAST,
        sessions_mobile DESC NULLS LAST, page_views_total DESC NULLS LAST,
        page_views_browser DESC NULLS LAST, page_views_mobile DESC NULLS LAST
) = 1
