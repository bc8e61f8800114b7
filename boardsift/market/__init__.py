"""Job market reports computed from the posting history."""
