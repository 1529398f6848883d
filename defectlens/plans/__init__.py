"""DataFrame plans of the complaint, recall, lag and risk tables."""
