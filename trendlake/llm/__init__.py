"""Operations for preparing language-model training data: scanning, deduplicating, mixing, packing."""
