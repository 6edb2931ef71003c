"""Feed data sources: documents, topic, landed lines, publish log, ledger and daily files."""
