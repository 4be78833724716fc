SELECT tsuid, fid FROM series
