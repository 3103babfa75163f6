"""Where rows come from: captured drop folders, text folders, listings and topics."""
