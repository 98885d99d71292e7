"""Reports on revenue, the sales organisation, retention and web traffic."""
