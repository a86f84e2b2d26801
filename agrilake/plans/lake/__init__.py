"""The shared data lake, which consolidates documents from the other stores with their lineage metadata."""
