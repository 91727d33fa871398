"""DataFrame-to-DataFrame operators: staging, dimensions, facts, loads,
history, checks, reports and behavioural analytics."""
