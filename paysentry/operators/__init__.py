"""DataFrame operators of the scoring pipeline, shared by batch and streaming."""
