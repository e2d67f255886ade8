"""DataFrame operators over the network tables, grouped by what riders and staff see."""
