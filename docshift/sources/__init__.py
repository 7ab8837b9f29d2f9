"""Reading collections and feeds, and the catalog tables jobs write to."""
