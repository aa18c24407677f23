"""Writers: message topics, previews and versioned keyed tables."""
