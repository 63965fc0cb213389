"""DataFrame -> DataFrame operators: windows, rankings, joins, ordered
(per-key sequence) operators, patterns, late data, state and timers."""
