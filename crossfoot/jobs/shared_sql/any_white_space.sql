'[\s\v\x{85}\pZ]'
