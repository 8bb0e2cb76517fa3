"""Text corpus preparation: deduplication, decontamination, scoring and mixing of documents."""
