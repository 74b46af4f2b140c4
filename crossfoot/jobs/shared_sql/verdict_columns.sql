metric, {{sums}}, presence, diff::TEXT::DOUBLE AS diff, passed, diff_rate
