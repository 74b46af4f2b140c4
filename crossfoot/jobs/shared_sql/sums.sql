source_value::TEXT::DOUBLE AS source_value, target_value::TEXT::DOUBLE AS target_value
