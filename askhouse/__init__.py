"""Load the XML dumps and update feeds of a Q&A site into validated tables."""

__version__ = "0.1.0"
