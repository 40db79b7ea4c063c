"""Jobs that train and apply Boltzmann machines on dense vectors."""
