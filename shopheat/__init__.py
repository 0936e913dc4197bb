"""Hot lists, trends and delivery checks for an online shop's browse and search events."""

__version__ = "0.1.0"
