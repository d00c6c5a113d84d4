"""Native column expressions (no UDFs) for parsing dates, sentences, charges and CSV lines."""
