report_date DESC NULLS LAST, loaded_at DESC, cate_rank DESC NULLS LAST, avg_star DESC NULLS LAST,
reviews_count DESC NULLS LAST
