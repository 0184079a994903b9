"""DataFrame -> DataFrame transformations of the feedback warehouse."""
