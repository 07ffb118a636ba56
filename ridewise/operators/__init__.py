"""DataFrame operators of the ride model: validation, cleaning, dedup, core
normalisation, integrity audit, reports and dashboard queries."""
