"""Operations for preparing text corpora: filters, deduplication, decontamination, scans, scoring,
tokenising, sharding and archive conversion."""
