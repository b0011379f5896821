"""Customer, fleet, network and finance reports that supplement the four marts."""
