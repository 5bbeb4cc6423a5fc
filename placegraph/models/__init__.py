"""Machine learning models for show categories, bike availability, sell-outs and venue segments."""
