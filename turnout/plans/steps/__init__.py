"""Individual steps of the main jobs, run over full tables to inspect intermediate results."""
