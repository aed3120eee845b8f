'^[\s\x0b\x{85}\pZ]+|[\s\x0b\x{85}\pZ]+$'
