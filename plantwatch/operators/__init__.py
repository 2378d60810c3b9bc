"""DataFrame-to-DataFrame operators over raw observations, Silver and Gold."""
