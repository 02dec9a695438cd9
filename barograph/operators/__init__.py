"""DataFrame transformations: pipeline steps and the generic operators they are built on."""
