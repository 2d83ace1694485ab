SELECT area, num_incidents FROM stored_area_counts
