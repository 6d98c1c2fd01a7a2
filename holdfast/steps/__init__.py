"""Pipeline steps shared by batch and streaming jobs. Each writes its outputs to a workspace."""
