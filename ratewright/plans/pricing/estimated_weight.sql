SELECT tracking_id, dead_weight_g, volumetric_weight_g,
    if(dead_weight_g > volumetric_weight_g, dead_weight_g, volumetric_weight_g)
        AS estimated_weight_g
FROM weight_estimate
