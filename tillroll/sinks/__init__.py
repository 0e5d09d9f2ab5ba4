"""Output writers. Each replaces only its own previous output, in a subdirectory of its target."""
