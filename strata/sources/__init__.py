"""Sources: recorded REST responses read as request chains, live REST fetching,
raw landing and parameterised SQL scans."""
