"""Jobs that write tables. Most take an open `LoadTransaction`, so callers can commit several writes together."""
