"""Jobs: read tables from a folder, run operators, return (and where asked, write) results."""
