SELECT tsuid, fid, metric FROM series WHERE metric = 'VIB_AXIAL'
