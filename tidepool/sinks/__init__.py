"""Writers: tables, text reports, relational databases, key-value hashes, search indexes and
message topics."""
