"""Jobs that implement caching patterns over the cache write log: expiry, invalidation, fallback and write-through."""
