WITH {{catalog_fields}}
FROM fields
