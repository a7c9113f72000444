('NORTH', 'SOUTH', 'EAST', 'WEST')
