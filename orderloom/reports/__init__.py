"""The four standard reports, user-supplied SQL reports, and upsert-based report refreshes."""
