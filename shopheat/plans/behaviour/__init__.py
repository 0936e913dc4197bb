"""User behaviour analysis: sessions, funnels, baskets and browsing paths."""
