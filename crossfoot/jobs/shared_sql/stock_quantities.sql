unnest(json_transform(record, '{
    "total_fulfillable_quantity": "VARCHAR", "afn_fulfillable_quantity": "VARCHAR",
    "afn_reserved_quantity": "VARCHAR", "reserved_fc_transfers": "VARCHAR",
    "reserved_fc_processing": "VARCHAR", "reserved_customerorders": "VARCHAR",
    "afn_unsellable_quantity": "VARCHAR", "afn_researching_quantity": "VARCHAR",
    "afn_inbound_working_quantity": "VARCHAR", "afn_inbound_shipped_quantity": "VARCHAR",
    "real_transit_quantity": "VARCHAR", "afn_inbound_receiving_quantity": "VARCHAR"
}'))
