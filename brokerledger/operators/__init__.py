"""DataFrame-to-DataFrame operators over statement records and the ledger."""
