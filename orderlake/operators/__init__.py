"""Generic DataFrame operators: quality rules, duplicates, ranking, joins and gates."""
