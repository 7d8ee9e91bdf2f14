"""Jobs that build reports from historical training logs."""
