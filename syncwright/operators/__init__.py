"""Building blocks of the jobs: validation, ranking, updates, paging,
catalog rendering and payload classification, as DataFrame functions."""
