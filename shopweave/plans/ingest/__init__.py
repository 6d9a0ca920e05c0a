"""Raw JSON and CSV ingestion: landing, parsing, quarantine, schema inference, warehouse setup."""
