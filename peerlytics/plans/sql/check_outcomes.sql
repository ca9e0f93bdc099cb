{outcomes}
