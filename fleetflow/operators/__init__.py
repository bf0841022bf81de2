"""DataFrame -> DataFrame transforms, identical in batch and streaming where stateless."""
