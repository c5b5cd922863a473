"""Count, encode and decode tokens using the vocabularies of published tokenizers."""
