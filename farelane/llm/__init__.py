"""Training-data operators: near-duplicates, licences, packing, line dedup, decontamination,
quality, secrets, toxicity, token archives and embedding near-duplicates."""
