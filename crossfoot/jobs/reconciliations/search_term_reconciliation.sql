WITH {{search_term_case}}
SELECT sid, report_date, {{verdict_columns}} FROM verdicts
