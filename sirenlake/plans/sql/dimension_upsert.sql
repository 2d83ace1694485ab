SELECT area_id, area, first_seq, is_new FROM merged_areas
