"""Image recognition for outlet shelf photos."""
