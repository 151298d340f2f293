"""Reports on occupancy, visits, audiences, capacity and partners."""
