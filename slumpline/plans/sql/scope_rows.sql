-- Lines kept for a run that isn't limited: all of them.
SELECT seq FROM mix_lines
