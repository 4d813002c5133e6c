"""DataFrame-to-DataFrame operators for cells, ticks, citations, orderings, graphs and user logic."""
