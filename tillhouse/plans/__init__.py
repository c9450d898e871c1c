"""Dataset definitions, expressed as transformations shared by batch and streaming jobs."""
